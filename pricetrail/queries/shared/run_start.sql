to_timestamp(floor(epoch($1) / 21600) * 21600)
