-- Stores with their store group.
SELECT *, country || ':' || shop_type AS store_group FROM stores
