-- Each distinct condition item with its canonical condition.
SELECT DISTINCT source_condition, condition FROM condition_items
