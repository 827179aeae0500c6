WITH parsed AS ${parsed_records}
SELECT * FROM ${live_flow}
