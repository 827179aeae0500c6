SELECT * FROM ${decode_value}
