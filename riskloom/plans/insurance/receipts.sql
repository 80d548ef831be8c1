SELECT * FROM $distinct_postings WHERE sub_code = 'LP' AND sub_type = 'S' AND batch_code = 'B522'
