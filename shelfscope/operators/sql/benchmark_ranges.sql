-- uses: item_benchmarks
SELECT item_id, store_group, COLUMNS('mean_price')::DOUBLE FROM item_benchmarks
