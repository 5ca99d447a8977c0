'^(?:trip_distance|.*_amount|extra|mta_tax|improvement_surcharge)$'
