SELECT array_to_string(items, ',') AS item_keys_list, len(items)::INTEGER AS set_size, purchase_count, support
FROM frequent_sets
WHERE len(items) > 1
