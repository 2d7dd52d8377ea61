SELECT * FROM ($location_lists)
