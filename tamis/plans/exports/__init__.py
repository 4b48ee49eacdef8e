"""Audits and reports over the monthly reimbursement exports."""
