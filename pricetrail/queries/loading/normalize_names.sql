SELECT offer_id, name, ${normalized_name: name} AS name_normalized FROM (SELECT DISTINCT offer_id, name FROM offers)
