SELECT target_date, code, name, nikkeiurl, quickurl, sbiurl, delivered_at FROM listing_lines WHERE in_use
