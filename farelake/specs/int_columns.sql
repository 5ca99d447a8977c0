'^(?:vendorid|passenger_count|ratecodeid|payment_type)$'
