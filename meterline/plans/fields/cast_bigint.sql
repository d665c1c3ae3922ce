SELECT cdr_id, pri_identity, be_id, recipient_number, calling_party_number, calling_party_imsi,
    imei, charging_party_number
FROM typed
