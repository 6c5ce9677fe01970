SELECT * FROM clicked_tracts
