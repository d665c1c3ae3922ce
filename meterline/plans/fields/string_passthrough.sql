SELECT cdr_id, cdr_type, split_cdr_reason, status, evt_source_category, obj_type, session_id,
    result_reason, COLUMNS('^fu_own_type_'), apn, url, access_network_address, ggsn_address,
    calling_cell_id, bearer_capability, service_id, sp_id, category_id, content_id, qos,
    charging_id, transition_id, service_type, calling_network_type, calling_vpn_top_group_number,
    calling_vpn_group_number, main_balance_info, chg_balance_info, chg_free_unit_info, user_state,
    charge_party_indicator, roaming_zone_id, fu_bonus_offer_id, filler
FROM typed
