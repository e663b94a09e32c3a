from episift.cli import main

main()
