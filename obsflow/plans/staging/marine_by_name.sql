[record[list_position(names, header)] FOR header IN {{marine_headers}}]
