SELECT * FROM {withholding_detail}
