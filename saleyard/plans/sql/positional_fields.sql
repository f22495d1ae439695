-- The 23 raw text fields of each sale record.
{sale_fields}
