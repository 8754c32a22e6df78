-- Every header field of every delivered file, with the column name that it becomes.
-- builds on: delivered_cells
SELECT delivery_id, kind, position, cell AS raw_name, name AS clean_name FROM delivered_cells WHERE record_no = 0
