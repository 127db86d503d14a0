-- Distinct buyers and average order value per age band and gender over uncleaned orders.
SELECT customer_age_group,
       customer_gender,
       count(DISTINCT customer_id) AS unique_customers,
       avg(total_amount) AS avg_spending
FROM {orders}
GROUP BY customer_age_group, customer_gender
ORDER BY avg_spending DESC
