"""Writers: zones per feed and batch, typed staging tables and keyed tables merged by batch."""
