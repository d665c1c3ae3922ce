SELECT 'accepted' AS dataset, filename, cdr_id::TEXT AS cdr_id, be_id::TEXT AS be_id,
    debit_amount::TEXT AS debit_amount, imei_str AS imei_text, fu_bonus_offer_id, filler,
    billing_month, event_hour, NULL::TEXT AS error_type, NULL::INT AS load_error_date
FROM landed_accepted
UNION ALL
SELECT 'rejected', filename, cdr_id, be_id, debit_amount, imei, fu_bonus_offer_id, filler,
    NULL, NULL, error_type, load_error_date
FROM landed_labelled
WHERE verdict = 'rejected'
