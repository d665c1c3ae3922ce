SELECT cdr_id, cdr_sub_id, cdr_batch_id, src_cdr_id, src_cdr_no, obj_id, owner_cust_id,
    default_acct_id, service_unit_type, total_tax, brand_id, main_offering_id,
    last_effect_offering, primary_offer_chg_amt,
    COLUMNS('^((actual|rate)_usage|debit_|reserved_|free_unit_amount_|(total|up|down)_flux)'),
    COLUMNS('^(acct|balance|cur|chg|bonus|current|fu_own_id|free_unit)_.*[0-9]$')
FROM typed
