-- Every step of the way up from each live category, until the way ends or would repeat itself.
WITH RECURSIVE live AS (SELECT * FROM categories WHERE deleted_at IS NULL),
walks AS (
    SELECT id AS category_id, level, id AS top_id, parent_id, [id] AS visited, name AS path FROM live
    UNION ALL
    SELECT w.category_id, w.level, c.id, c.parent_id, list_append(w.visited, c.id), c.name || ' > ' || w.path
    FROM walks w JOIN live c ON c.id = w.parent_id
    WHERE NOT list_contains(w.visited, c.id)
)
SELECT * FROM walks
