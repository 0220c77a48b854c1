-- Reference result of the catalog titles query, in DuckDB SQL.
SELECT parent_asin AS item_id, min(title) AS title FROM product_meta WHERE parent_asin IS NOT NULL GROUP BY parent_asin
