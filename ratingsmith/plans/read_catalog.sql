-- Reference result of the read catalog query, in DuckDB SQL.
SELECT parent_asin AS item_id, title FROM product_meta
