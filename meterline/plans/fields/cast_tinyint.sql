SELECT cdr_id, service_category, usage_service_type, pay_type, charging_type, roam_state,
    online_charging_flag
FROM typed
