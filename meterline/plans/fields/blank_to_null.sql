SELECT cdr_id, fu_charging_offer_id FROM typed
