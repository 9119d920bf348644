SELECT * EXCLUDE (period) FROM {summary_of_periods} WHERE period = 202501
