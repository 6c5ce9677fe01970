-- The lake rows above the id cursor.
SELECT lake_rows.* FROM lake_rows, cursors WHERE id_cursor IS NULL OR service_request_id > id_cursor
