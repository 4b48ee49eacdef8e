"""Drug reimbursements by therapeutic class: transform half-year workbooks into a monthly table."""
