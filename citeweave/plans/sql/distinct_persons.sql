select * from distinct_persons
