SELECT cdr_id, src_rec_line_no, std_evt_type_id, result_code, hot_seq, cp_id, usage_measure_id,
    usage_measure_id_2, service_unit_type_2, timezone_of_sgsn, elapse_duration,
    bearer_protocol_type, service_level, dt_discount, rating_group, home_zone_id, special_zone_id,
    data_zone_id, group_pay_flag, rat_type,
    COLUMNS('^calling_(home|roam)_(country|area|network)_'),
    COLUMNS('^(currency_id|oper_type|fu_measure_id)_')
FROM typed
