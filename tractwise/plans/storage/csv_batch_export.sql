SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*)) AS "\0" FROM warehouse_rows
