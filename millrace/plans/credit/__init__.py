"""Credit scoring: predict loan repayment and the credit amount granted to a client."""
