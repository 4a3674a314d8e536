"""Distributed operators shared by the plans. Each handles skewed data where one key has most of the rows."""
