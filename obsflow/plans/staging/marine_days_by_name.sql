list_transform({{marine_by_name}}, lambda cell, place: if(place = 1, cell[:8], cell))
