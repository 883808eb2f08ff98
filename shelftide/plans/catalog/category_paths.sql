SELECT category_id,
       CASE WHEN parent_id IS NULL THEN 'rooted' WHEN list_contains(visited, parent_id) THEN 'cyclic'
            ELSE 'orphaned' END AS chain_state,
       CASE WHEN parent_id IS NULL THEN top_id END AS root_id,
       CASE WHEN parent_id IS NULL THEN len(visited)::INT END AS depth,
       CASE WHEN parent_id IS NULL THEN path END AS full_path,
       CASE WHEN parent_id IS NULL THEN level = len(visited) END AS level_matches
FROM {{category_walks}}
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY category_id)
