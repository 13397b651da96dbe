-- Condition items named by curated synonyms, else by the built-in rules.
, cmap AS (SELECT DISTINCT source_condition, condition FROM condition_items),
syn AS (
    SELECT lower(trim(synonym, ' ')) AS k, min(canonical) AS canonical
    FROM condition_synonym WHERE canonical IS NOT NULL GROUP BY 1
)
SELECT c.source_condition, coalesce(s.canonical, c.condition) AS condition, s.canonical IS NOT NULL AS matched
FROM cmap c LEFT JOIN syn s ON lower(trim(c.source_condition, ' ')) = s.k
