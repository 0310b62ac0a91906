-- 1 below 0 degrees, one more for every ten degrees, and 5 from 30 upwards or if unknown.
5 - len([edge FOR edge IN [0, 10, 20, 30] IF temp < edge])
