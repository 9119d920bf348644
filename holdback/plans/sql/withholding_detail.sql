SELECT * FROM {detail_of_periods} WHERE period = 202501
