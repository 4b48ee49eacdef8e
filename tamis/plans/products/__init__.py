"""Drug reimbursements by product: yearly tables in wide and long format, and their audits."""
