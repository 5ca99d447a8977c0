${monthly_validation}
