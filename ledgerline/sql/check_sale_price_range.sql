-- Order lines priced outside [0, 10000].
select order_item_id, order_id, sale_price from slv_order_items where sale_price < 0 or sale_price > 10000
