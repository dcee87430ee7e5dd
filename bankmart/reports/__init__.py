"""The eleven standard management reports and the job that publishes them."""
