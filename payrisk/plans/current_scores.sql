SELECT payment_id, model_version, scored_at, fraud_probability FROM payment_scores
WHERE fraud_probability IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY scored_at DESC, model_version DESC) = 1
