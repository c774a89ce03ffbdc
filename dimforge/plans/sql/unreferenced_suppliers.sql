-- with: warehouse
SELECT s.supplier_key, s.name, s.contact
FROM dim_supplier s
WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.supplier_id = s.supplier_id)
