-- One row per item of the three list columns.
SELECT list_column, nct_number, item FROM list_items
