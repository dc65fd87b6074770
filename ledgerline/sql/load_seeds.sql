-- The channel map as delivered.
select raw_traffic_source, normalized_channel, is_paid from traffic_source_map
