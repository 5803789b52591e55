-- Serving snapshot: latest version per record with the serving types.
{serving_rows}
