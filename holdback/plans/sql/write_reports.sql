SELECT * FROM {filter_equal}
