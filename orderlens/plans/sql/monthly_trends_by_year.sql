-- Rows, revenue and distinct buyers per calendar month, each year apart, over uncleaned orders.
SELECT order_year,
       order_month,
       count(*) AS orders,
       sum(total_amount) AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM {orders}
GROUP BY order_year, order_month
ORDER BY order_year, order_month
