-- Ticket rows of two report dates, all columns, repeats kept.
SELECT * FROM sale_tickets WHERE sale_date IN (DATE '2014-06-11', DATE '2013-06-12')
