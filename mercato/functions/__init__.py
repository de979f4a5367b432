"""Column expressions: cleaning rules, masks and the device-event parser."""
