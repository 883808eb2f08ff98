WITH live AS (SELECT * FROM categories WHERE deleted_at IS NULL)
SELECT id AS category_id, external_id, name, level, is_active,
       (SELECT parent.name FROM live parent WHERE parent.id = c.parent_id) AS parent_name,
       ARRAY(SELECT child.id FROM live child WHERE child.parent_id = c.id ORDER BY child.id) AS child_ids
FROM live c
