WITH RECURSIVE {{land_positions}}, links AS (
    SELECT a.stn, b.stn AS neighbour FROM land_positions a, land_positions b WHERE {{great_circle_km}} <= 10
), reachable AS (
    SELECT stn AS stn_id, stn FROM land_positions
    UNION
    SELECT stn_id, neighbour FROM reachable JOIN links USING (stn)
)
SELECT stn_id, min(stn) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY stn_id
