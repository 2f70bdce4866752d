"""DataFrame-to-DataFrame building blocks of the reports and the message flow."""
