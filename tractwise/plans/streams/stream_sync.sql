SELECT * EXCLUDE (landed_at) FROM lake_rows EXCEPT SELECT * FROM warehouse_rows
