select _c0, regexp_replace(regexp_replace(seats, '\s*-\s*', '-', 'g'), '\+$', '-50') as seats from cafes
