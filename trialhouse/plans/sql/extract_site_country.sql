-- Each distinct site item with its country.
SELECT DISTINCT item AS location, country FROM site_items
