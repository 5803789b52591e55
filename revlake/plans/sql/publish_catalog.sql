-- Wide snapshot: the current row of every record, all history columns.
{current_rows}
