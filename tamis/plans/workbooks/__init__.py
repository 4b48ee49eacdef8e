"""Selection, decoding and error reporting for delivered reimbursement workbooks."""
