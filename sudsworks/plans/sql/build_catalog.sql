-- needs: 
SELECT id, name, category, cost, created_at, updated_at, deleted_at FROM catalog_items
WHERE deleted_at IS NULL QUALIFY row_number() OVER (PARTITION BY name ORDER BY updated_at DESC, id DESC) = 1
