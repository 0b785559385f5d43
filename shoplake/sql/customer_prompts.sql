-- What a model is asked about each customer with orders.
SELECT customer_id, customer_segment, churn_risk, 'Respond with ONLY a JSON object. No markdown, no code blocks.' || chr(10) ||
  'Format: {"persona":"2-sentence customer profile","strategy":"one specific retention action"}' || chr(10) ||
  'Segment:' || customer_segment || ' Risk:' || churn_risk AS prompt
FROM ({dim_customers_analyst}) WHERE order_count > 0
