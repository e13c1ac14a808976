SELECT array_to_string(given.items, ',') AS given_item_keys, added AS added_item_key, whole.purchase_count,
    whole.purchase_count / given.purchase_count AS confidence, confidence / alone.support AS lift
FROM (SELECT *, unnest(items) AS added FROM frequent_sets) whole
JOIN frequent_sets given ON given.items = list_filter(whole.items, lambda item: item != added)
JOIN frequent_sets alone ON alone.items = [added]
WHERE 10 * whole.purchase_count >= given.purchase_count
