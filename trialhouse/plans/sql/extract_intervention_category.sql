-- Each distinct intervention item with its category.
SELECT DISTINCT item AS intervention_item, category FROM intervention_items
