-- Rows, revenue and average order value per category over enriched, uncleaned orders.
SELECT category,
       count(*) AS total_orders,
       sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_order_value
FROM {orders}
GROUP BY category
ORDER BY total_revenue DESC
