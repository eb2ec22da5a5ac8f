select * from states
